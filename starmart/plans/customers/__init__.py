"""Customer identity, segmentation, value and retention jobs."""
