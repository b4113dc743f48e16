"""Column helpers shared by the detections: time, exact arithmetic, text."""
