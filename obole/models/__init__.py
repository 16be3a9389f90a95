"""Scoring, clustering and forecasting models."""
