"""Machine learning jobs on the source data: prediction, segmentation and anomaly scoring."""
