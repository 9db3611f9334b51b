"""Models trained on warehouse data: classifiers, clustering, recommenders and outlier detection."""
