"""The dimensional trip model: a staging view, a zone dimension and fact tables."""
