"""Audience segmentation and visitor behavior analysis."""
