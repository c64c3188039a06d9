"""steerage: distributed feature engineering and model selection for passenger manifests.

The library turns labelled and unlabelled passenger manifests into feature tables,
imputes missing values from statistics or trained models, ranks features, and trains,
validates and applies classifiers, all as Spark DataFrame and MLlib jobs.
"""

__version__ = "0.1.0"
