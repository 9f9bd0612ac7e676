"""Model training, calibration and customer segmentation on prepared features and churn labels."""
