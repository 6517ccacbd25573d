"""Marketplace ML models for segmentation, delivery, text, demand and anomaly detection."""
