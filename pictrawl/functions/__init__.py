"""Column functions. All run in the JVM, except those in ``html`` and ``pixels`` and one Unicode step."""
