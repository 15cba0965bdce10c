"""Extract a page's article using each block's document frequency (``spread``) among pages of the same host.

A block's weight is its length divided by its document frequency, so weight measures page-specific content. The
highest-weight text determines which flagged elements are just article wrappers, as well as the baseline frequency of
the page's content. Blocks above that baseline are treated as boilerplate. Boilerplate splits the page into runs of
unique blocks, and the article consists of the main run and its continuations.

Articles on the same host often share a structure: the same subheadings, and the same short table cells and list items.
These labels also exceed the baseline, but they do not end a run and are retained with the surrounding text.

Some non-article content differs on every page, such as teasers, navigation links and comment count headings. It is
detected by its structure and its position relative to the main run.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import chain, count, groupby, takewhile
from typing import NamedTuple

from graftwood.llm.html_blocks import BODY, IN_ARTICLE, IN_MAIN, OUTSIDE, Block

# Minimum length for a block to count as prose rather than a label.
_MIN_PROSE_CHARS = 60
# A title or article/main markup multiplies a text's weight by _CREDIT; each flagged ancestor divides it by _DOUBT.
_CREDIT, _DOUBT = 4, 8
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_CELL_TAGS = frozenset({"caption", "dd", "dt", "li", "td", "th"})
# "12 comments", "Comments (12)" or "12 replies to <title>".
_COMMENT_COUNT = re.compile(
    r"[0-9][0-9,.]* \w+(?: (?:on|to) (?P<title>.+))?:?|[^\W0-9]+\W+[0-9][0-9,.]*\W?"
)


class Thresholds(NamedTuple):
    """Document frequency thresholds at which a block is dropped even when surrounded by unique text.

    ``template`` is a page count that applies to any block. ``factor`` applies to prose, as a multiple of the baseline.
    """

    template: int
    factor: int


def select_article_blocks(
    blocks: list[Block], doc_freqs: list[int], thresholds: Thresholds
) -> list[int]:
    """Return the indices of the article's blocks in page order."""
    return _Page(blocks, doc_freqs, thresholds).article()


class _Page:
    def __init__(
        self, blocks: list[Block], doc_freqs: list[int], thresholds: Thresholds
    ):
        self._blocks = blocks
        self._spreads = doc_freqs
        self._thresholds = thresholds
        self._weights = [
            0 if block.is_links else len(block.text) / freq
            for block, freq in zip(blocks, doc_freqs)
        ]

    def article(self) -> list[int]:
        candidates = self._within_declared(self._without_teasers(self._not_furniture()))
        if not candidates:
            return []
        in_semantic_scope = all(
            self._blocks[index].scope != OUTSIDE for index in candidates
        )
        in_one_container = (
            len({self._blocks[index].container for index in candidates}) == 1
        )
        baseline_freq = self._own_spread(candidates)
        if (
            baseline_freq >= self._thresholds.template
            and not in_semantic_scope
            and not in_one_container
        ):
            return []
        boilerplate = self._boilerplate(
            candidates, baseline_freq
        ) | self._comment_counts(candidates)
        labels = set(filter(self._is_label, boilerplate.intersection(candidates)))
        runs = self._unique_runs(candidates, boilerplate, labels)
        selected = self._without_links_around(
            self._main_run_continued(runs, boilerplate, labels)
        )
        return self._with_title(self._with_labels(selected, labels), baseline_freq)

    def _not_furniture(self) -> list[int]:
        """Filter out link lists and blocks in flagged elements, except for elements that wrap the main content.

        Template text cannot be the main content, unless it is an article that most pages repeat along with its title.
        """
        regions = defaultdict(list)
        template_freq = self._thresholds.template
        titles = [
            i
            for i, block in enumerate(self._blocks)
            if block.scope == IN_ARTICLE and self._is_heading(i)
        ]
        is_republished = bool(titles) and self._spreads[titles[0]] >= template_freq
        for index, block in enumerate(self._blocks):
            if self._weights[index] and (
                self._spreads[index] < template_freq
                or is_republished
                and block.scope == IN_ARTICLE
            ):
                regions[block.mark_start].append(index)
        scores = [
            (score, -start)
            for start, region in regions.items()
            if (score := self._claim(region))
        ]
        main_start = -max(scores)[1] if scores else 0
        return [
            index
            for index, block in enumerate(self._blocks)
            if block.mark_start <= main_start <= block.mark_end
            and not (
                block.is_links
                and block.tag in ("li", "td")
                and block.scope != IN_ARTICLE
            )
        ]

    def _claim(self, region: list[int]) -> tuple[bool, float] | None:
        """Score the text in one flagged element as a main content candidate, or return None if it is ineligible.

        An element flagged as page chrome needs a title, article markup or a name that indicates content, and ranks
        below all other candidates.
        """
        first = self._blocks[region[0]]
        body = [self._blocks[index] for index in region if not self._is_heading(index)]
        has_title = len(body) < len(region)
        scope = max((block.scope for block in body), default=OUTSIDE)
        has_prose = any(len(block.text) >= _MIN_PROSE_CHARS for block in body)
        is_body_text = has_prose and (first.is_content or not first.is_furniture)
        if not body or not (has_title or scope == IN_ARTICLE or is_body_text):
            return None
        boost = _CREDIT ** (has_title + (scope != OUTSIDE))
        return (
            not first.is_furniture,
            self._weight(region) * boost * _DOUBT**-first.n_marks,
        )

    def _without_teasers(self, indices: list[int]) -> list[int]:
        """Drop article elements with a linked title and at most one paragraph, if a higher-weight article outranks them."""
        by_article, teasers = defaultdict(list), {}
        for index in indices:
            by_article[self._blocks[index].article].append(index)
        for article, group in by_article.items():
            heading = next(filter(self._is_heading, group), None)
            if (
                article
                and heading is not None
                and self._blocks[heading].is_links
                and sum(map(self._is_prose, group)) < 2
            ):
                teasers[article] = heading
        if (
            not teasers
            or (
                title := self._title(
                    i for i in indices if self._blocks[i].article not in teasers
                )
            )
            is None
        ):
            return indices
        main_weight = self._weight(by_article[self._blocks[title].article])
        dropped_articles = {
            article
            for article, heading in teasers.items()
            if self._weight(by_article[article]) < main_weight
            and self._rank(title) <= self._rank(heading)
        }
        return [
            index
            for index in indices
            if self._blocks[index].article not in dropped_articles
        ]

    def _within_declared(self, indices: list[int]) -> list[int]:
        """Restrict blocks to the article or main scope, if it has the page title or over a quarter of the weight."""
        weights = Counter()
        for index in indices:
            weights[self._blocks[index].scope] += self._weights[index]
        eligible_scopes = {
            self._blocks[index].scope
            for index in indices
            if self._blocks[index].tag == "h1"
        }
        eligible_scopes |= {
            scope
            for scope, weight in weights.items()
            if _CREDIT * weight > weights.total()
        }
        scope = max(eligible_scopes, default=OUTSIDE)
        min_scope_by_tag = {"h1": min(scope, IN_MAIN)}
        return [
            i
            for i in indices
            if self._blocks[i].scope >= min_scope_by_tag.get(self._blocks[i].tag, scope)
        ]

    def _own_spread(self, candidates: list[int]) -> int:
        """Return the baseline document frequency of the page's content, which exceeds 1 if the host republishes it."""
        top_candidate = max(
            candidates,
            key=lambda i: (
                self._spreads[i] < self._thresholds.template,
                self._weights[i],
            ),
        )
        return min(
            self._spreads[index]
            for index in candidates
            if index == top_candidate or self._is_prose(index)
        )

    def _boilerplate(self, candidates: list[int], baseline_freq: int) -> set[int]:
        """Return blocks above the baseline frequency, except quotations: low-frequency blocks in a content container."""
        content_by_container = defaultdict(list)
        for index in candidates:
            if self._spreads[index] <= baseline_freq and self._weights[index]:
                content_by_container[self._blocks[index].container].append(index)

        def is_quotation(index: int) -> bool:
            block = self._blocks[index]
            freq = self._spreads[index]
            siblings = content_by_container.get(block.container)
            in_content = bool(siblings) and (
                block.container != BODY or siblings[0] < index < siblings[-1]
            )
            is_rare = (
                freq < self._thresholds.factor * baseline_freq
                or len(block.text) < _MIN_PROSE_CHARS
            )
            is_exempt = (
                in_content or is_rare
                if block.scope == IN_ARTICLE
                else in_content and is_rare
            )
            return is_exempt and freq < self._thresholds.template

        repeated = {
            index for index, freq in enumerate(self._spreads) if freq > baseline_freq
        }
        return repeated - set(filter(is_quotation, repeated.intersection(candidates)))

    def _comment_counts(self, candidates: list[int]) -> set[int]:
        """Find comment headings that follow the page's first prose and vary only by comment count and page title."""
        title = self._title(candidates)
        title_text = None if title is None else self._blocks[title].text

        def is_comment_count(index: int) -> bool:
            match = self._opens_discussion(index) and _COMMENT_COUNT.fullmatch(
                self._blocks[index].text
            )
            return bool(match) and (
                not match["title"]
                or title_text is not None
                and title_text in match["title"]
            )

        min_freq = min(self._spreads[index] for index in candidates)
        first_prose = next(
            (
                i
                for i in candidates
                if self._spreads[i] == min_freq and self._is_prose(i)
            ),
            len(self._blocks),
        )
        return set(filter(is_comment_count, range(first_prose, len(self._blocks))))

    def _unique_runs(
        self, candidates: list[int], boilerplate: set[int], labels: set[int]
    ) -> list[list[int]]:
        """Split the candidates into runs separated by boilerplate.

        A gap of only labels does not end a run if the text continues in the same container or in article/main scope.
        """

        def is_continuation(before: Block, after: Block) -> bool:
            return before.container == after.container != BODY or OUTSIDE not in (
                before.scope,
                after.scope,
            )

        runs, is_label_gap = [], False
        for is_boilerplate, indices in groupby(
            sorted(boilerplate.union(candidates)), boilerplate.__contains__
        ):
            segment = list(indices)
            if is_boilerplate:
                is_label_gap = labels.issuperset(segment)
            elif (
                runs
                and is_label_gap
                and is_continuation(
                    self._blocks[runs[-1][-1]], self._blocks[segment[0]]
                )
            ):
                runs[-1] += segment
            else:
                runs.append(segment)
        return runs

    def _main_run_continued(
        self, runs: list[list[int]], boilerplate: set[int], labels: set[int]
    ) -> list[int]:
        """Return the blocks of the main run and its continuations.

        The main run is the first with at least half the maximum weight, since comments follow their article. Runs under
        a comments heading that follows the title and its text are never the main run, regardless of length.
        Across boilerplate, the article continues only in an article element or in runs with a matching signature. After
        a repeated comments heading, only matches outside that heading's container count.
        If the article lacks a title and the preceding run has one, that run is included too.
        """
        eligible = self._before_discussion(runs, boilerplate)
        weights = [
            self._weight(run) * _CREDIT ** self._is_titled(run) for run in eligible
        ]
        min_weight = max(weights) / 2
        main_index = next(
            run_index
            for run_index, weight in enumerate(weights)
            if weight >= min_weight
        )
        comments_start = min(
            (
                i
                for i in boilerplate
                if i > runs[main_index][-1] and self._opens_discussion(i)
            ),
            default=None,
        )
        signatures = [self._kinds(run, labels) for run in runs]
        selected_runs, article_signatures = {main_index}, set(signatures[main_index])
        for run_index in (
            *range(main_index + 1, len(runs)),
            *range(main_index - 1, -1, -1),
        ):
            shared_containers = {
                container for container, _ in signatures[run_index] & article_signatures
            }
            if comments_start is not None and runs[run_index][0] > comments_start:
                is_continuation = shared_containers - {
                    None,
                    self._blocks[comments_start].container,
                }
            else:
                is_continuation = (
                    shared_containers
                    or self._blocks[runs[run_index][-1]].scope == IN_ARTICLE
                )
            if is_continuation:
                selected_runs.add(run_index)
                article_signatures |= signatures[run_index]
        first = min(selected_runs)
        if (
            first
            and not self._is_heading(runs[first][0])
            and any(map(self._is_heading, runs[first - 1]))
        ):
            selected_runs.add(first - 1)
        return [
            index for run_index in sorted(selected_runs) for index in runs[run_index]
        ]

    def _before_discussion(
        self, runs: list[list[int]], boilerplate: set[int]
    ) -> list[list[int]]:
        title = self._title(chain.from_iterable(runs))
        title_run = next(
            (run for run in runs if title in run and any(map(self._is_prose, run))),
            runs[-1],
        )
        end = min(
            (i for i in boilerplate if i > title_run[-1] and self._opens_discussion(i)),
            default=len(self._blocks),
        )
        return [run for run in runs if run[0] < end]

    def _without_links_around(self, selected: list[int]) -> list[int]:
        """Trim navigation: leading and trailing links in their own containers, outside any article element."""
        blocks = self._blocks
        containers = {
            blocks[i].container
            for i in selected
            if self._weights[i] or self._is_heading(i)
        }
        content = [
            i
            for i in selected
            if blocks[i].container in containers or blocks[i].scope == IN_ARTICLE
        ] or selected
        return [index for index in selected if content[0] <= index <= content[-1]]

    def _with_title(self, selected: list[int], baseline_freq: int) -> list[int]:
        """Prepend a page-specific title from the header just before an article that has no article markup.

        Skipped if no block exceeds the baseline frequency, since the heading could equally be the site name.
        """
        if (
            self._blocks[selected[0]].scope == IN_ARTICLE
            or self._is_heading(selected[0])
            or max(self._spreads) <= baseline_freq
        ):
            return selected

        def is_title_candidate(index: int) -> bool:
            block = self._blocks[index]
            is_eligible = self._spreads[index] <= baseline_freq and not (
                block.is_furniture or block.is_links or block.article
            )
            return is_eligible and block.n_marks > 0 and block.tag in ("h1", "h2")

        preceding = takewhile(
            lambda index: not self._is_prose(index), range(selected[0] - 1, -1, -1)
        )
        title = self._title([*filter(is_title_candidate, preceding), *selected])
        return selected if title is None or title >= selected[0] else [title, *selected]

    def _kinds(self, run: list[int], labels: set[int]) -> set[tuple[int | None, str]]:
        """Return a run's signatures: ``(container, tag)`` per block and ``(None, tag)`` per repeated heading above it."""
        preceding_labels = takewhile(labels.__contains__, count(run[0] - 1, -1))
        headings = {
            (None, self._blocks[index].tag)
            for index in preceding_labels
            if self._is_heading(index)
        }
        return headings | {
            (self._blocks[index].container, self._blocks[index].tag) for index in run
        }

    def _with_labels(self, selected: list[int], labels: set[int]) -> list[int]:
        """Add the headings above selected blocks and the cells adjacent to selected cells.

        Outside an article element, a heading before the text is treated as a site heading, and a table before the first
        paragraph as page layout.
        """
        blocks, retained = self._blocks, set(selected)
        paragraphs = (
            i
            for i in selected
            if blocks[i].tag not in _CELL_TAGS and not self._is_heading(i)
        )
        first_paragraph = next(paragraphs, len(blocks))

        def should_attach(label: int, neighbour: int) -> bool:
            if self._is_heading(label):
                is_compatible = neighbour > label
                start = selected[0]
            else:
                is_compatible = blocks[neighbour].tag in _CELL_TAGS
                start = first_paragraph
            in_content = (
                label > start and blocks[label].container == blocks[neighbour].container
            )
            return is_compatible and (in_content or blocks[label].scope == IN_ARTICLE)

        for step in (-1, 1):
            for label in sorted(labels, reverse=step > 0):
                if label + step in retained and should_attach(label, label + step):
                    retained.add(label)
        return sorted(retained)

    def _title(self, indices: Iterable[int]) -> int | None:
        """Return the highest-ranked non-template heading, taking the first on a tie."""
        headings = (
            i
            for i in indices
            if self._is_heading(i) and self._spreads[i] < self._thresholds.template
        )
        return min(headings, key=self._rank, default=None)

    def _rank(self, heading: int) -> tuple[str, bool]:
        return self._blocks[heading].tag, self._blocks[heading].scope != IN_ARTICLE

    def _weight(self, indices: list[int]) -> float:
        return sum(self._weights[index] for index in indices)

    def _is_prose(self, index: int) -> bool:
        return (
            len(self._blocks[index].text) >= _MIN_PROSE_CHARS
            and not self._blocks[index].is_links
        )

    def _is_heading(self, index: int) -> bool:
        return self._blocks[index].tag in _HEADING_TAGS

    def _is_label(self, index: int) -> bool:
        block = self._blocks[index]
        is_structural = block.tag in _HEADING_TAGS or block.tag in _CELL_TAGS
        return (
            is_structural
            and len(block.text) < _MIN_PROSE_CHARS
            and not (block.is_links or block.names_furniture)
        )

    def _opens_discussion(self, index: int) -> bool:
        block = self._blocks[index]
        return (
            block.tag in _HEADING_TAGS and not block.is_links and block.names_discussion
        )

    def _is_titled(self, indices: list[int]) -> bool:
        return 0 < sum(map(self._is_heading, indices)) < len(indices)
