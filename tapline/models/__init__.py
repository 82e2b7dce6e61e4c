"""Models trained on cleaned sales: anomaly detection, segmentation, size imputation and demand."""
