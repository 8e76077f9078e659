"""Generic DataFrame operators: size-checked joins, integrity checks, ordering and table maintenance."""
