"""Models trained on network traffic and analyst labels."""
