"""Structured Streaming jobs: continuous panel curation, advisor usage totals
and score-feed counts, each restartable from its checkpoint without loss or
double counting."""
