"""Per-app traffic metrics and client clock skew analysis."""
