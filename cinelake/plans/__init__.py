"""Catalogue plans: the Bronze and Silver layers, reports, audits and models."""
