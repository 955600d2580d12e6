"""Risk control: high-traffic IP addresses, shared accounts and abuse detection."""
