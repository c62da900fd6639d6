"""DataFrame → DataFrame operators of a study."""
