"""Contact tracing: classroom and bus contacts of infectious people, notifications and transmission analysis."""
