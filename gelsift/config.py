"""Configuration of a screening run: column names, precision, folds, targets and weights.

Everything here is plain driver-side data. Column names are the cleaned workbook headers
(lower case, as loaded into the raw tables) mapped to the canonical names used downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns that record where and when a sheet row was loaded; never workbook content.
PROVENANCE_COLUMNS: tuple[str, ...] = ("source_file", "sheet_row", "measured_at", "ingested_at")

# The twelve measured properties, in configured order, with their score weights.
# The weights sum to 1.00; negative weights penalise a property.
DEFAULT_TARGET_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("mobility_cm2_v_s", 0.20),
    ("transconductance_ms", 0.20),
    ("vth_v", -0.05),
    ("electrical_conductivity_s_cm", 0.10),
    ("on_off_ratio", 0.05),
    ("volumetric_capacitance_c", 0.15),
    ("ionic_conductivity", 0.05),
    ("uc_figure_of_merit", 0.20),
    ("youngs_modulus", -0.10),
    ("fracture_strain", 0.10),
    ("toughness", 0.05),
    ("cyclability", 0.05),
)


@dataclass(frozen=True)
class LibrarySpec:
    """How one material library sheet maps to its clean table.

    ``prefix`` names the output columns (``a`` gives ``a_id``, ``a_name`` ...). ``text`` and
    ``numeric`` map clean output suffixes to raw sheet columns, in output order.
    """

    prefix: str
    id_column: str
    text: tuple[tuple[str, str], ...]
    numeric: tuple[tuple[str, str], ...]

    @property
    def key(self) -> str:
        return f"{self.prefix}_id"

    def output_columns(self) -> list[str]:
        return [self.key] + [f"{self.prefix}_{s}" for s, _ in self.text + self.numeric]

    def hsp_columns(self) -> list[str]:
        return [f"{self.prefix}_hsp_{c}" for c in ("dd", "dp", "dh")]


MONOMERS = LibrarySpec(
    prefix="a",
    id_column="id",
    text=(("name", "monomer"), ("smiles", "monomer_smiles")),
    numeric=(("mw", "mw"), ("hsp_dd", "hsp_dd"), ("hsp_dp", "hsp_dp"), ("hsp_dh", "hsp_dh")),
)
POLYMERS = LibrarySpec(
    prefix="b",
    id_column="id",
    text=(("name", "gcp"), ("smiles", "gcp_smiles")),
    numeric=(
        ("mw", "mw"),
        ("pdi", "pdi"),
        ("hsp_dd", "hsp_dd"),
        ("hsp_dp", "hsp_dp"),
        ("hsp_dh", "hsp_dh"),
    ),
)
SOLVENTS = LibrarySpec(
    prefix="c",
    id_column="id",
    text=(("name", "solvent"), ("smiles", "solvent_smiles")),
    numeric=(
        ("boiling_point", "boiling_point"),
        ("dielectric", "dielectric"),
        ("hsp_dd", "hsp_dd"),
        ("hsp_dp", "hsp_dp"),
        ("hsp_dh", "hsp_dh"),
    ),
)


@dataclass(frozen=True)
class ScreenConfig:
    """Names and numbers that drive cleaning, enrichment, training and scoring."""

    # Run-sheet header -> canonical name. Headers absent from a sheet are added as null.
    run_renames: tuple[tuple[str, str], ...] = (
        ("hydrogel_no", "hydrogel_id"),
        ("monomer", "a_id"),
        ("gcp", "b_id"),
        ("solvent", "c_id"),
        ("formed", "formable"),
        ("p_or_n", "type_pn"),
    )
    ratio_col: str = "p_a_to_b_wtfrac"
    crosslink_col: str = "p_crosslink_time_min"
    solids_col: str = "p_solids_wt_c"
    label_col: str = "formable"
    sample_col: str = "hydrogel_id"
    key_cols: tuple[str, str, str] = ("a_id", "b_id", "c_id")
    ratio_decimals: int = 3
    solids_decimals: int = 2
    solids_min: float = 0.0
    solids_max: float = 100.0
    n_folds: int = 5
    seed: int = 42
    target_weights: tuple[tuple[str, float], ...] = DEFAULT_TARGET_WEIGHTS
    libraries: tuple[LibrarySpec, LibrarySpec, LibrarySpec] = (MONOMERS, POLYMERS, SOLVENTS)
    provenance: tuple[str, ...] = PROVENANCE_COLUMNS
    # Extra column names never used as features (besides the built-in exclusions).
    exclude_features: tuple[str, ...] = field(default_factory=tuple)

    @property
    def targets(self) -> list[str]:
        return [t for t, _ in self.target_weights]

    @property
    def weights(self) -> dict[str, float]:
        return dict(self.target_weights)

    @property
    def ratio_r_col(self) -> str:
        return f"{self.ratio_col}_r3"

    @property
    def solids_r_col(self) -> str:
        return "p_solids_r2"


DEFAULT_CONFIG = ScreenConfig()
