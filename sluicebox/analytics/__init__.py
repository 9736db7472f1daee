"""Business reports over the silver and gold layers, as DataFrame functions."""
