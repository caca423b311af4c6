"""Generic DataFrame operators, independent of the insurance and chat domains."""
