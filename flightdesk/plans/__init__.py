"""End-to-end plans: storage locations and the multi-step model studies."""
