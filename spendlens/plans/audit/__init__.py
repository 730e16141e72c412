"""Audit jobs that validate the media plan and reconcile it against delivery."""
