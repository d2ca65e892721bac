"""Default thresholds and sizes for the counting methods. Operators accept overrides as parameters."""

# Confidence thresholds: inclusive (>=) for the direct method, exclusive (>) for the cascade.
DIRECT_CONFIDENCE = 0.34
CASCADE_CONFIDENCE = 0.3

# Non-maximum suppression (NMS): class-agnostic in the cascade, per class in the detector's post-processing.
CASCADE_IOU = 0.3
DETECTOR_IOU = 0.7
MAX_DETECTIONS = 300

# Crowded images: above this many boxes, boxes whose centres are within the radius (pixels) are merged.
CROWD_SIZE = 50
CLUSTER_RADIUS = 20

# Masks: pixels above this probability are foreground, and the region of interest is padded by this margin (pixels).
MASK_THRESHOLD = 0.4
ROI_MARGIN = 5

# Edge values above this threshold are drawn on the overlay.
STRONG_EDGE_THRESHOLD = 120

# Side length of the square model inputs, and the number of mask labels (background plus seven pipe classes).
SEGMENTER_SIZE = 256
DETECTOR_SIZE = 640
MASK_LABELS = 8

# Training schedule.
BATCH_SIZE = 4
EPOCHS = 50
EARLY_STOPPING_PATIENCE = 100
SEED = 0

# IoU thresholds for detection metrics: 0.50, 0.55, ..., 0.95.
MATCH_IOU_THRESHOLDS = tuple(percent / 100 for percent in range(50, 100, 5))

# Probabilities are clipped to this minimum when computing cross-entropy.
MIN_PROBABILITY = 1e-7

# Name of the "no pipe" class in the class table.
BACKGROUND = "background"
