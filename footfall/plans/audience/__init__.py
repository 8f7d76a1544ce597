"""Audience analytics: user identity, acquisition and retention."""
