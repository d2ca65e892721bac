"""Detection and segmentation models that callers pass to jobs for image inference."""
