"""Column functions: strict JSON checks, member text, message forms, bytes and keys."""
