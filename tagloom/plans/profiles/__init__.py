"""User profiles: age bands inferred from merged label sets, and per-account tags."""
