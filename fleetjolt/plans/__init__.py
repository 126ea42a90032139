"""Analyses implemented as DataFrame transformations. All table writes are handled by ``fleetjolt.jobs``."""
