"""The rolling-window rule: its settings, windows, alerts and cases."""
