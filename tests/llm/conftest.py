import pytest

from haulbook.llm import neighbourhoods


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of texts sent for comparison in each pass of a near-duplicate search."""
    counts, original_links = [], neighbourhoods._links

    def links_spy(tiles, compare):
        counts.append(tiles.count())
        return original_links(tiles, compare)

    monkeypatch.setattr(neighbourhoods, "_links", links_spy)
    return counts
