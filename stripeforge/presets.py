"""Rules, policies and thresholds of the dataset preparation, in one place.

Every operator takes these as parameters; the values here are the defaults
of the dataset preparation.
"""

from __future__ import annotations

# Label-correction rules: (lesion label, diagnosis, corrected label), applied
# in this order; a rule's number is its 1-based position in the list.
LABEL_RULES = [
    ("malignant", "seborrheic keratosis", "benign"),
    ("benign", "basal cell carcinoma", "malignant"),
    ("unknown", "actinic keratosis", "benign"),
    ("unknown", "basal cell carcinoma", "malignant"),
    ("unknown", "dermatofibroma", "benign"),
    ("unknown", "pigmented benign keratosis", "benign"),
    ("unknown", "squamous cell carcinoma", "malignant"),
    ("unknown", "vascular lesion", "benign"),
    ("indeterminate", "nevus", "benign"),
    ("indeterminate/benign", "nevus", "benign"),
    ("indeterminate", "atypical melanocytic proliferation", "benign"),
    ("indeterminate/malignant", "atypical melanocytic proliferation", "benign"),
]

# The value that stands for a missing clinical field.
UNKNOWN = "unknown"

# Clinical columns of the catalog, in catalog order.
CLINICAL_COLUMNS = ("lesion_type", "diagnosis", "diagnosis_confirm_type")

# Image file extensions the catalog accepts, most preferred first.
IMAGE_EXTENSIONS = (".jpeg", ".jpg", ".png")

# The two labels a model is trained on, and their encoded values.
TRAINABLE_LABELS = {"benign": 0, "malignant": 1}

# Shorter side (pixels) from which an image counts as high resolution.
HI_RES_MIN_SIDE = 2000

# Width of the profile histograms' bins.
HISTOGRAM_BIN = 500

# Stratified split: strata, seed and the share of each stratum for val and test.
SPLIT_STRATA = ("diagnosis", "resolution")
SEED = 42
VAL_RATIO = 0.15
TEST_RATIO = 0.15
MIN_STRATUM_FOR_HOLDOUT = 3

# Augmentation variants: rotation angles (degrees) and flips per label.
ALL_ANGLES = (0.0, 22.5, 45.0, 67.5, 90.0, 112.5, 135.0)
VARIANT_POLICY = {
    "benign": ((0.0, 45.0, 90.0, 135.0), ("f0",)),
    "malignant": (ALL_ANGLES, ("f0", "f1", "f2", "f3")),
}
DEFAULT_VARIANTS = (ALL_ANGLES, ("f0",))

# Stripe size (width, height) at full scale, and at the hundredth scale in
# which the landed rasters are stored.
STRIPE_SIZE = (1000, 2000)
STORED_STRIPE_SIZE = (10, 20)

# Mini-batches.
BATCH_SIZE = 8

# Archive API: base URL and resource forms.
ARCHIVE_BASE = "https://lesions.example.net/api/v1/"
LISTING_PATH = "image?limit={limit}&offset={offset}&sort=name&sortdir=1"
DESCRIPTION_PATH = "image/{image_id}"
IMAGE_PATH = "image/{image_id}/download?contentDisposition=inline"
SEGMENTATION_LIST_PATH = "segmentation?limit=0&imageId={image_id}"
MASK_PATH = "segmentation/{seg_id}/mask?contentDisposition=inline"

# Fetching: retries after the first try, delay between tries, request timeout.
MAX_RETRIES = 5
RETRY_DELAY_S = 5.0
REQUEST_TIMEOUT_S = 20.0
FETCH_CONCURRENCY = 16

# Preferred annotator skill when choosing one segmentation mask per image.
PREFERRED_SKILL = "expert"


def variants_for(label: str | None) -> tuple[tuple[float, ...], tuple[str, ...]]:
    """Angles and flips that an image with ``label`` is augmented with."""
    return VARIANT_POLICY.get(label, DEFAULT_VARIANTS)
