"""Models trained on the archive: classifier, rarity, forecast, load states and templates."""
