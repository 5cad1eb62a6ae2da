"""Credit default, segmentation and anomaly models trained on the client feature matrix."""
