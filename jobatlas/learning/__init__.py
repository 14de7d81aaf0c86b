"""Models trained on listing text to capture signals that keyword rules miss."""
