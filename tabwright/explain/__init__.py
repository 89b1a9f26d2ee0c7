"""Shapley attributions for whole tables.

An explainer reads the ``features`` array and adds ``phi``, an array of the same length, and ``base_value``. For every
row, the base value plus the sum of ``phi`` equals the model's output.
"""
