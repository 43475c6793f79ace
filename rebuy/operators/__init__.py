"""Relational building blocks: features, scoring, evaluation, profiling, selection, learners."""
