"""SQL expressions that resolve URL references against a page's base URL, following RFC 3986."""

from __future__ import annotations

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Splits any URL into three capture groups: scheme and host, path, and query and fragment.
URL_PARTS = r"(?s)^((?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?)([^?#]*)(.*)"


def resolve_url(base: str, reference: str) -> str:
    """Build SQL resolving ``reference`` against ``base``; a null or blank one yields ``base``.

    Both arguments are also SQL expressions, so the result can be used inside a SQL lambda.
    """
    origin = _extract_url_part(base, 1)
    path = _extract_url_part(base, 2)
    base_dir = (
        f"regexp_replace(if({path} = '' AND {origin} <> '', '/', {path}), '[^/]*$', '')"
    )
    base_prefix = f"""CASE
        WHEN written = '' THEN {base}
        WHEN written LIKE '//%' THEN regexp_extract({base}, '{SCHEME}', 0)
        WHEN written LIKE '/%' THEN {origin}
        WHEN written LIKE '#%' THEN substring_index({base}, '#', 1)
        WHEN written LIKE '?%' THEN {origin} || {path}
        WHEN written RLIKE '{SCHEME}' THEN ''
        ELSE {origin} || {base_dir} END"""
    trimmed = rf"btrim(nvl({reference}, ''), ' \t\r\n')"
    merged = _let("written", trimmed, f"{base_prefix} || written")
    normalized = f"{_extract_url_part('merged', 1)} || {_remove_dot_segments(_extract_url_part('merged', 2))} || {_extract_url_part('merged', 3)}"
    return _let("merged", merged, f"if(contains(merged, '/.'), {normalized}, merged)")


def _remove_dot_segments(path: str) -> str:
    """Build SQL that removes each '.' path segment, and each '..' with its preceding segment."""
    segments = f"split(regexp_replace({path}, '/[.]{{1,2}}$', '$0/'), '/')"
    merge_expr = """CASE segment
        WHEN '.' THEN kept
        WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
        ELSE array_append(kept, segment) END"""
    empty_array = "cast(array() AS array<string>)"
    return f"array_join(aggregate({segments}, {empty_array}, (kept, segment) -> {merge_expr}), '/')"


def _extract_url_part(url: str, group: int) -> str:
    return f"regexp_extract({url}, '{URL_PARTS}', {group})"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
