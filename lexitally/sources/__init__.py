"""Sources and sinks: document trees, packed key/value records, stored models and the feed."""
