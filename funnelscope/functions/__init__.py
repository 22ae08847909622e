"""Column expressions shared by the operators (all JVM-side except the
Unicode key normaliser, which runs on distinct keys only)."""
