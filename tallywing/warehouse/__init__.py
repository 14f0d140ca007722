"""The star schema: one fact table of detections and five dimensions."""
