"""DataFrame operators over readings and daily series."""
