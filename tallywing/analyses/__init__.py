"""Analytical queries on the cleaned observations table.

Each function takes the detections to analyse and returns a lazy DataFrame. Pass the full
dataset, or filter it with a `selection.Selection` for dashboard metrics. Unless documented
otherwise, rows with a null grouping key are excluded and distinct counts ignore nulls.
"""
