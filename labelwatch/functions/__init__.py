"""Column expressions. Everything here stays JVM-side and inside whole-stage codegen."""
