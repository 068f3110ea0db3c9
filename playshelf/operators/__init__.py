"""Generic DataFrame operators with no game-specific logic. Each is designed to handle heavy key skew."""
