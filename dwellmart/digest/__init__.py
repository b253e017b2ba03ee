"""Subscriber digests: latest batch selection, preference matching and message generation."""
