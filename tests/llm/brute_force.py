"""What the jobs must return, computed the slow and obvious way."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

END = 256


def folded(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def in_fold(doc_id, fold, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


def windows(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def quality_counts(text):
    own = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    times = Counter(eights := windows(own, 8))
    repeated = {
        start + step
        for start, window in enumerate(eights)
        if times[window] > 1
        for step in range(8)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
    return (
        len(own),
        sum(map(len, own)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def site_rule(url, rules):
    """The host, the path, and the action and text of the longest rule that fits."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host, fitting = folded(host), []
    for action, rule in rules:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(
            f"/{start}"
        ):
            fitting.append((action, rule))
    return (
        host,
        path,
        *max(fitting, key=lambda found: len(found[1]), default=(None, None)),
    )


def validated_spans(text):
    def digits(number):
        return [int(digit) for digit in number if digit.isdigit()]

    def luhn(number):
        return (
            sum(
                sum(divmod(digit * (1 + place % 2), 10))
                for place, digit in enumerate(digits(number)[::-1])
            )
            % 10
        )

    kinds = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda found: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda found: max(map(float, found.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda found: 14 <= len(digits(found)) <= 19 and luhn(found) == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda found: 10 <= len(digits(found)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in kinds.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def archive_entries(pages):
    first = {}
    for page in sorted(
        (page for page in pages if page["page_id"] is not None),
        key=lambda page: page["page_id"],
    ):
        first.setdefault(page["html"] or "", page["page_id"])
    for page in pages:
        payload = (page["html"] or "").encode()
        original = first.get(page["html"] or "")
        kind = (
            ("response", None)
            if original in (None, page["page_id"])
            else ("revisit", original)
        )
        yield page["page_id"], len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *kind


def symbols(text):
    return [*" ".join(words(folded(text))).encode(), END]


class Ppm:
    """PPM with escape method C, which excludes symbols one context after another."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for event, times in Counter(
            event for text in texts for event in self._events(text)
        ).items():
            self._learn(event, times)

    def probability(self, context, symbol):
        excluded, so_far = set(), 1.0
        for depth in range(self.order, -1, -1):
            if seen := self.followers.get(context[self.order - depth :]):
                total = sum(
                    count for other, count in seen.items() if other not in excluded
                ) + len(seen)
                if symbol in seen:
                    return so_far * seen[symbol] / total
                so_far *= len(seen) / total
                excluded |= seen.keys()
        return so_far / (END + 1 - len(excluded))

    def score(self, text):
        events = Counter(self._events(text))
        return sum(
            times * math.log10(self.probability(event[:-1], event[-1]))
            for event, times in events.items()
        )

    def score_while_learning(self, text):
        score = 0.0
        for event in self._events(text):
            score += math.log10(self.probability(event[:-1], event[-1]))
            self._learn(event, 1)
        return score

    def _learn(self, event, times):
        for depth in range(self.order + 1):
            self.followers[event[self.order - depth : self.order]][event[-1]] += times

    def _events(self, text):
        return windows([END] * self.order + symbols(text), self.order + 1)


def jaccard_groups(docs, width=5, percent=75):
    """For each id and text: the id, the size of its set, the smallest id within reach, and its links."""
    tokens = [words(folded(text)) for _, text in docs]
    sets = [set(windows(own, width) or [tuple(own)] * bool(own)) for own in tokens]

    def linked(one, other):
        shared = len(one & other)
        return shared and 100 * shared >= percent * (len(one) + len(other) - shared)

    links = [
        [b for b, other in enumerate(sets) if a != b and linked(one, other)]
        for a, one in enumerate(sets)
    ]
    rows = []
    for start, (doc_id, _) in enumerate(docs):
        reached, waiting = {start}, [start]
        for node in waiting:
            waiting += set(links[node]) - reached
            reached.update(links[node])
        ids = [docs[node][0] for node in reached if docs[node][0] is not None]
        rows.append(
            (doc_id, len(sets[start]), min(ids, default=None), len(links[start]))
        )
    return rows


def overlaps(texts, items):
    def tokens(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))

    owners = defaultdict(set)
    for item_id, text in items:
        if own := tokens(text):
            for window in windows(own, min(len(own), 13)):
                owners[window].add(item_id)
    widths = set(map(len, owners))
    for own in map(tokens, texts):
        hit, found = set(), set()
        for width in widths:
            for start, window in enumerate(windows(own, width)):
                if window in owners:
                    hit.update(range(start, start + width))
                    found |= owners[window] - {None}
        yield len(own), len(hit), len(found), sha256(sorted(map(str, found))), bool(
            hit
        ) and 20 * len(hit) >= len(own)


def best_segmentation(data, scores, fallback_score):
    """The highest sum of scores over all ways to cut the bytes into pieces or single bytes."""
    best = [0.0]
    for end in range(1, len(data) + 1):
        starts = range(max(end - 64, 0), end)
        options = [
            best[start] + scores[data[start:end]]
            for start in starts
            if data[start:end] in scores
        ]
        best.append(max([best[-1] + fallback_score, *options]))
    return best[-1]


def first_fit_decreasing(lengths, capacity):
    """The lengths in each bin, when every bin is tried in turn."""
    bins = []
    for length in sorted(
        (min(capacity, n - start) for n in lengths for start in range(0, n, capacity)),
        reverse=True,
    ):
        if all(sum(own) + length > capacity for own in bins):
            bins.append([])
        next(own for own in bins if sum(own) + length <= capacity).append(length)
    return bins


def letter_runs(text):
    return re.findall("[a-z\u00c0-\u00ff]+", folded(text))


def is_one_edit(one, other):
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    shorter, longer = sorted((one, other), key=len)
    shortened = (longer[:at] + longer[at + 1 :] for at in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in shortened


def spelling_variants(runs, min_length=5, min_count=3):
    """The word, its form and root, its count, its near words and the form's count."""
    counts = {
        word: n
        for word, n in Counter(runs).items()
        if len(word) >= min_length and n >= min_count
    }
    near = {
        word: [other for other in counts if is_one_edit(word, other)] for word in counts
    }
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return [
        (word, form, root(word), counts[word], len(near[word]), counts.get(form))
        for word, form in forms.items()
    ]


def nearest_entry(point, codebook):
    """The squared distance and the index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, entry)), index)
        for index, entry in enumerate(codebook)
    )


def product_codes(vectors, n_parts, n_entries, iterations):
    """For vectors in the order of their ids: the code and error of each, and the codebooks."""
    width = len(vectors[0]) // n_parts
    codes = []
    codebooks = []
    for start in range(0, n_parts * width, width):
        points = [
            [math.floor(256 * x) for x in vector[start : start + width]]
            for vector in vectors
        ]
        codebook = points[:n_entries]
        for _ in range(iterations):
            members = defaultdict(list)
            for point in points:
                members[nearest_entry(point, codebook)[1]].append(point)
            for index, own in members.items():
                codebook[index] = [sum(values) // len(own) for values in zip(*own)]
        codebooks.append(codebook)
        codes.append([nearest_entry(point, codebook) for point in points])
    return [
        (bytes(index for _, index in own), sum(error for error, _ in own))
        for own in zip(*codes)
    ], codebooks


def without_frequent_lines(docs, limits):
    """For each host and text: the clean text, the number of lines removed, and whether that depletes it."""

    def normal(line):
        return re.sub(
            "[0-9]",
            "0",
            re.sub(
                r"[\x09-\x0D\x20-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]", "", folded(line)
            ),
        )

    def longest_lines(text):
        lines = sorted(text.encode().split(b"\n"), key=lambda line: (-len(line), line))
        least = limits.version_share * len(b"".join(lines))
        return next(
            tuple(lines[:n])
            for n in range(1, len(lines) + 1)
            if len(b"".join(lines[:n])) >= least
        )

    versions = {}
    for host, text in docs:
        versions.setdefault((host, longest_lines(text or "")), set()).update(
            map(normal, (text or "").split("\n"))
        )
    for host, text in docs:
        others = [lines for (at, _), lines in versions.items() if at == host]
        limit = min(
            max(limits.line_documents, limits.line_share * len(others)),
            limits.line_ceiling,
        )
        lines = (text or "").split("\n")
        kept = [
            line
            for line in lines
            if not normal(line)
            or sum(normal(line) in other for other in others) <= limit
        ]
        before = len(words(text))
        after = len(words("\n".join(kept)))
        is_depleted = after < before and (
            after < limits.kept_words or after < limits.kept_share * before
        )
        yield "\n".join(kept), len(lines) - len(kept), is_depleted


def pattern_fits(pattern, url):
    """Whether a rule as in the lists of advert blockers fits, tried character by character from every place."""

    def fits(rest, at):
        if rest in ("", "|"):
            return not rest or at == len(url)
        if rest[0] == "*":
            return any(fits(rest[1:], later) for later in range(at, len(url) + 1))
        if at == len(url):
            return rest[0] == "^" and fits(rest[1:], at)
        is_separator = not url[at].isalnum() and url[at] not in "_.%-"
        return (
            is_separator if rest[0] == "^" else rest[0].lower() == url[at].lower()
        ) and fits(rest[1:], at + 1)

    starts = [0] if pattern.startswith("|") else range(len(url) + 1)
    if pattern.startswith("||"):
        first, end = re.search("://([^/?#]*)", url).span(1)
        starts = [
            at for at in range(first, end + 1) if at == first or url[at - 1] == "."
        ]
    return any(fits(pattern.lstrip("|"), start) for start in starts)


def text_features(text):
    own = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_words, chars, _, repeated_lines, repeated_words, _ = quality_counts(text)
    sizes = [len(word.encode()) for word in own]
    classes = (
        r"A-Z a-z 0-9 \x80-\U0010ffff !-/:-@\[-`{-~ #*$%&|<> . , !? | ()\[\]{}".split()
    )
    return [
        math.log1p(n_words),
        math.log1p(len(lines)),
        chars / max(n_words, 1),
        n_words / max(len(lines), 1),
        *(
            n / max(n_words, 1)
            for n in (
                len(set(own)),
                sum(n <= 3 for n in sizes),
                sum(n > 20 for n in sizes),
            )
        ),
        repeated_words / max(n_words, 1),
        repeated_lines / max(len(lines), 1),
        *(
            len(re.findall(f"[{members}]", text or "")) / max(chars, 1)
            for members in classes
        ),
    ]


def boosted_scores(rows, labels, settings):
    """Each row's probability under trees that try every value of every feature as a threshold."""
    margins = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        rows
    )

    def grow(members, depth, scores):
        def slope(some):
            return sum(scores[n] - labels[n] for n in some)

        def step(some):
            return slope(some) / (
                sum(scores[n] * (1 - scores[n]) for n in some) + settings.l2
            )

        best, sides = slope(members) * step(members), []
        for feature in range(len(rows[0]) * bool(depth)):
            for threshold in sorted({rows[n][feature] for n in members}):
                halves = [
                    [n for n in members if (rows[n][feature] > threshold) == right]
                    for right in (False, True)
                ]
                worth = sum(slope(half) * step(half) for half in halves)
                if min(map(len, halves)) >= settings.min_leaf_rows and worth > best:
                    best, sides = worth, halves
        for half in sides:
            grow(half, depth - 1, scores)
        for n in [] if sides else members:
            margins[n] -= settings.learning_rate * step(members)

    for _ in range(settings.n_trees):
        grow(
            range(len(rows)),
            settings.depth,
            [1 / (1 + math.exp(-margin)) for margin in margins],
        )
    return [1 / (1 + math.exp(-margin)) for margin in margins]


def bootstrapped(texts, seeds, settings):
    """The known instances, in texts of plain lower-case words and of instances, which are the words with a digit."""
    streams = [text.split() for text in set(texts)]
    mentions = defaultdict(list)
    phrases = Counter(
        phrase for own in streams for width in (1, 2) for phrase in windows(own, width)
    )
    for own in streams:
        for at, word in enumerate(own):
            before = [
                ("before", *own[at - width : at]) for width in (1, 2) if width <= at
            ]
            after = [
                ("after", *own[at + 1 : at + 1 + width])
                for width in (1, 2)
                if at + width < len(own)
            ]
            mentions[word] += [before + after] * (not word.isalpha())
    fillers = defaultdict(list)
    for word, contexts in mentions.items():
        for pattern in (pattern for patterns in contexts for pattern in patterns):
            fillers[pattern].append(word)
    graph = {
        pattern: set(found)
        for pattern, found in fillers.items()
        if len(set(found))
        >= settings.min_selectivity
        * (len(set(found)) + phrases[pattern[1:]] - len(found))
    }
    known = dict.fromkeys(seeds, 1.0)
    while True:
        trusted, accepted = {}, {}
        for pattern, found in graph.items():
            confidence = sum(known.get(word, 0) for word in found) / (len(found) + 1)
            if (
                len(found & known.keys()) >= settings.min_support
                and round(confidence, 9) >= settings.min_confidence
            ):
                trusted[pattern] = confidence
        for word in {
            word for pattern in trusted for word in graph[pattern]
        } - known.keys():
            doubt = math.prod(
                1 - confidence
                for pattern, confidence in trusted.items()
                if word in graph[pattern]
            )
            share = sum(
                bool(trusted.keys() & patterns) for patterns in mentions[word]
            ) / len(mentions[word])
            if round(settings.decay * (1 - doubt) * share, 9) >= settings.min_score:
                accepted[word] = settings.decay * (1 - doubt)
        if not accepted:
            return set(known)
        known |= accepted


def block_spreads(pages, width):
    """For pages that are lists of a tag and a text: on how many pages over half of each block's words are repeated."""

    def substrings(tag, text):
        tokens = [f"<{tag}>", *text.split(), "</>"]
        return windows(tokens + ["</>"] * (width - len(tokens)), width)

    counts = Counter(
        found
        for page in pages
        for found in {own for block in page for own in substrings(*block)}
    )

    def spread(tag, text):
        own = [counts[found] for found in substrings(tag, text)]
        by_word = [
            max(own[max(at - width + 1, 0) : at + 1])
            for at in range(1, len(text.split()) + 1)
        ]
        return max(
            n
            for n in by_word
            if 2 * sum(other >= n for other in by_word) > len(by_word)
        )

    return [[spread(*block) for block in page] for page in pages]


def unmarked_articles(pages, settings):
    """The articles of one host's distinct pages, each a list of containers that are lists of paragraphs."""
    template = max(
        settings.template_pages, math.ceil(settings.template_share * len(pages))
    )
    spreads = block_spreads(
        [[("p", text) for own in page for text in own] for page in pages],
        settings.repeat_tokens,
    )
    for page, own_spreads in zip(pages, spreads):
        blocks = [
            (box, text, own_spreads.pop(0))
            for box, texts in enumerate(page)
            for text in texts
        ]
        *_, heaviest = max(
            [own for own in blocks if own[2] < template] or blocks,
            key=lambda own: len(own[1]) / own[2],
        )
        own = min(
            [heaviest, *(spread for _, text, spread in blocks if len(text) >= 60)]
        )
        runs, own_boxes = [[]], {box for box, _, spread in blocks if spread <= own}
        for box, text, spread in blocks:
            is_rare = len(text) < 60 or spread < settings.boilerplate_factor * own
            if spread <= own or box in own_boxes and spread < template and is_rare:
                runs[-1].append((box, text, spread))
            else:
                runs.append([])
        weights = [sum(len(text) / spread for _, text, spread in run) for run in runs]
        boxes = {
            box
            for box, *_ in next(
                run for run, weight in zip(runs, weights) if 2 * weight >= max(weights)
            )
        }
        for run in runs * len(runs):
            boxes |= (
                {box for box, *_ in run}
                if any(box in boxes for box, *_ in run)
                else set()
            )
        is_template = own >= template and len(page) > 1
        yield " ".join(
            text
            for run in runs
            for box, text, _ in run
            if box in boxes and not is_template
        )
