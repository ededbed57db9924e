"""Data sources and sinks: source trees, manifests, topics and stores."""
