"""gelsift: screening of hydrogel formulations on Spark.

Cleans material libraries and lab run sheets, joins them into one feature table with stable
formulation ids and solubility distances, selects a formability classifier and a
multi-property regressor by cross-validation with MLlib, and ranks new candidate formulations
by a weighted score of their predicted properties.
"""

__version__ = "0.1.0"
