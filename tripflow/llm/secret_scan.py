"""Finding credentials, and telling live ones from examples by who holds them. Built-in functions only.

A key from a tutorial is pasted into repositories of many owners, while a real key stays with one owner however
often that owner repeats it. So candidates are hashed, and each hash is counted over the whole corpus by distinct
repositories and owners. Neither results nor stored steps contain a credential itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import select_texts
from tripflow.llm.shuffles import salted_join, store
from tripflow.llm.spans import Pattern, find_spans, max_preceding_span_end

_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""

PATTERNS = (
    Pattern(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}[A-Za-z0-9+/_.=-]++",
        certain=r"""length(regexp_replace(value, '^[^:=]*[:=][ "\']*', '')) >= 12""",
    ),
    Pattern("access", r"AKIA[A-Z0-9]{14,}+", certain="true"),
    Pattern("hex", r"[0-9a-f]{16,}+", certain="true"),
    # The published token prefixes of code hosts, chat, payment and cloud services.
    Pattern(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|hf_)[\w-]{16,}+",
    ),
    Pattern("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Pattern("bearer", r"Bearer [\w.~+/-]{16,}+=*+"),
    Pattern("url_password", r"://[^\s:/@]++:[^\s/@]{8,}+(?=@)"),
    Pattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,32}-----",
    ),
)

# What stands before the credential itself in a match of these kinds.
_CREDENTIAL_PREFIXES = {
    "assign": rf"^\w+{_ASSIGNMENT}",
    "bearer": "^Bearer ",
    "url_password": "^://[^:]+:",
}

# Words and runs with which people mark a value as a stand-in.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}|0{8}|12345678|abcdefgh"
_MIN_DISTINCT_CHARACTERS = 6


def _extract_credential() -> Column:
    stripped = (
        F.when(F.col("kind") == kind, F.regexp_replace("value", lead, ""))
        for kind, lead in _CREDENTIAL_PREFIXES.items()
    )
    return F.coalesce(*stripped, "value")


def _looks_live(credential: Column) -> Column:
    """Whether a value is varied like a generated one, and is neither a plain number nor a marked stand-in."""
    varied = (
        F.size(F.array_distinct(F.split(credential, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        varied
        & credential.rlike("[A-Za-z]")
        & credential.rlike("[0-9A-Z]")
        & ~credential.rlike(_PLACEHOLDER)
    )


def find_secret_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Every match of ``PATTERNS``, with its ``repository``, ``owner``, ``secret_sha256`` and ``looks_live``."""
    texts = select_texts(
        docs,
        repository=F.col(repository).cast("string"),
        owner=F.col(owner).cast("string"),
    )
    found = find_spans(texts, PATTERNS).withColumn("credential", _extract_credential())
    described = {
        "secret_sha256": F.sha2("credential", 256),
        "looks_live": _looks_live(F.col("credential")),
    }
    return found.withColumns(described).drop("value", "credential", "before", "after")


def ownership_counts(candidates: DataFrame) -> DataFrame:
    """The ``n_occurrences``, ``n_repositories`` and ``n_owners`` of each ``secret_sha256``.

    Counts are rolled up from repositories to owners to hashes, so a popular example never gathers in one task.
    """
    by_repository = candidates.groupBy("secret_sha256", "owner", "repository").agg(
        F.count("*").alias("n_occurrences")
    )
    occurrences = F.sum("n_occurrences").alias("n_occurrences")
    by_owner = by_repository.groupBy("secret_sha256", "owner").agg(
        occurrences, F.count("*").alias("n_repositories")
    )
    return by_owner.groupBy("secret_sha256").agg(
        occurrences,
        F.sum("n_repositories").alias("n_repositories"),
        F.count("*").alias("n_owners"),
    )


def find_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """One row per finding: its span, its hash, the ownership counts of that hash, and a ``verdict``.

    - ``example``: at least ``example_owners`` owners and ``example_repositories`` repositories hold it.
    - ``placeholder``: it is rarer, but does not look like a generated credential.
    - ``live``: it looks like one and belongs to a single owner.
    - ``shared``: it looks like one and a few owners hold it, as after a fork.

    Certain matches are always findings. Any other is one if it is live or shared and lies within no other finding.
    ``repository`` and ``owner`` name columns, in which null counts as one more name. A null or empty text has no
    findings, and a repeated ``doc_id`` counts once.
    """
    candidates = store(find_secret_candidates(docs, repository, owner))
    counted = salted_join(
        candidates,
        store(ownership_counts(candidates)),
        "secret_sha256",
        "n_occurrences",
    )
    widely_copied = (F.col("n_owners") >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = (
        F.when(widely_copied, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    return (
        counted.withColumn("verdict", verdict)
        .where("certain OR verdict IN ('live', 'shared')")
        .withColumn("reach", max_preceding_span_end())
        .where("certain OR `end` > reach")
        .drop("reach", "looks_live")
    )
