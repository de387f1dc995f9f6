"""Reusable distributed operators: long form, exact quantiles, ordered prefix
sums, safe binning with information value / weight of evidence, population
stability and ranking metrics."""
