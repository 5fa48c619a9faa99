"""Scalar column functions shared by all jobs and reports."""
