"""Operators for building language-model training corpora from documents, web pages and vectors."""
