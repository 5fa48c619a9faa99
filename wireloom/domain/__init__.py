"""Domain logic for flows, scans and alerts, shared by the streaming jobs and batch reports."""
