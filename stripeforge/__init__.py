"""stripeforge: prepare a labelled dermoscopy image dataset with Spark.

The library turns landed archive captures (listing pages, JSON descriptions,
the image folder, decoded rasters, segmentation lists and the HTTP request
log) into a cleaned image catalog, profile reports, exact stratified splits,
class-balancing augmented stripes, training manifests and mini-batches.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
expression; jobs in :mod:`stripeforge.plans` read the landed tables from a
folder and compose them.
"""

__version__ = "0.1.0"
