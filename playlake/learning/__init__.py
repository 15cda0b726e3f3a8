"""Classification, regression and clustering models, selected by algorithm name."""
