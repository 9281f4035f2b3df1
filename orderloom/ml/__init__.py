"""Models trained on warehouse data: forecasting, scoring, segmentation and recommendations."""
