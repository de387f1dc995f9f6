"""Query plans built from the operators: panel curation, profiling, cleaning,
binning, selection, modelling, evaluation, monitoring and usage accounting."""
