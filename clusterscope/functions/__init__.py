"""Column-expression helpers: vector arithmetic and text parsing, all JVM-side."""
