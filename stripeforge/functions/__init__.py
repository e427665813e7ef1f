"""Column expressions, pixel kernels and codecs."""
