"""Native column expressions: weekdays, map sheets, projection and text helpers."""
