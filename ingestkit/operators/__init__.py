"""DataFrame operators: decode and route, window counts, alerts, batching, replay."""
