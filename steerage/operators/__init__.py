"""Relational operators over passenger frames: ranking, encoding, binning, scaling,
group features, folds, profiles and data-quality reports."""
