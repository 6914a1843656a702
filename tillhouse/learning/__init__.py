"""Predictive models that complement the marts: customer value, return risk, segments, recommendations, forecasts.

Every model is trained on the cluster, persisted as warehouse tables, and loaded from them for scoring.
"""
