"""Customer analytics: segmentation, acquisition cost and purchase behavior."""
