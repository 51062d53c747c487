"""Column expressions. All run inside the JVM unless their docstring says otherwise."""
