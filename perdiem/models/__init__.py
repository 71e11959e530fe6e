"""Baseline models for audits: costs, urgency, peer groups, forecasts and identities."""
