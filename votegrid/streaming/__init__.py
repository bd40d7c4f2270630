"""Canvass reports kept current while the contact log streams in."""
